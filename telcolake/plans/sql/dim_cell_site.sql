-- Distinct cell sites with an MD5 key of id and city.
SELECT md5(cell_id || city) AS cell_sk, cell_id, city, site_name, latitude, longitude
FROM (SELECT DISTINCT cell_id, city, site_name, latitude, longitude FROM cell_sites)
