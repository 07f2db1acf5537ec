WITH __MODELS__
SELECT request_id, received_at, model_version,
       CASE WHEN model_version IS NOT NULL THEN 'Production' END AS model_stage, status,
       CASE WHEN status = 'ok' THEN
         list_transform(features, lambda r:
           CASE WHEN intercept + list_sum(list_transform(list_zip(r, coefficients), lambda t: t[1] * t[2])) > 0
                THEN 1.0 ELSE 0.0 END::DOUBLE)
       END AS predictions
FROM validated
