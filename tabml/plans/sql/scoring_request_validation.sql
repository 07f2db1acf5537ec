WITH __MODELS__
SELECT request_id, received_at, model_name, n_rows, status FROM validated
