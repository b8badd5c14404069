-- The ages that each band covers.
FROM (VALUES (0, 18, '0 a 18'), (19, 34, '19 a 34'), (35, 55, '35 a 55'), (56, 75, '56 a 75'),
             (76, 2147483647, '75+')) AS bands(youngest, oldest, band)
