WITH __KEPT__, __CATEGORICAL__
SELECT column_name, value, n, idx FROM cat_index
