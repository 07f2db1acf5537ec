WITH __KEPT__
SELECT customerID,
       CASE WHEN substr(md5('42:' || customerID), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END AS split
FROM kept
