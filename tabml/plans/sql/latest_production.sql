WITH __MODELS__
SELECT name, version, version IS NOT NULL AS has_production FROM models
