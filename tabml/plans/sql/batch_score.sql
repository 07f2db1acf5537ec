WITH __MODELS__
SELECT request_id, received_at, row_pos, customer_id, model_name, model_version, margin,
       probability, prediction
FROM scored
