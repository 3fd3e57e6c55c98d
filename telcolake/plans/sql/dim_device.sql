-- Distinct TAC, brand and model with an MD5 key (NULL when a part is NULL).
SELECT md5(tac || brand) AS device_sk, tac, brand, model FROM (SELECT DISTINCT tac, brand, model FROM devices)
