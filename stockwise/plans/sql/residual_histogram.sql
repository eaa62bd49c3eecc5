WITH MM AS (SELECT min(e) AS lo, max(e) AS hi, (max(e) - min(e)) / 40.0::DOUBLE AS w FROM HE),
BINS AS (SELECT range::INT AS bin_index FROM range(1, 41)),
C AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((e - lo) / w) + 1, 40) END::INT AS bin_index, count(*) AS row_count
      FROM HE, MM GROUP BY 1)
SELECT b.bin_index,
       CASE WHEN hi = lo THEN lo ELSE lo + (b.bin_index - 1) * w END AS bin_lower,
       CASE WHEN hi = lo THEN lo ELSE lo + b.bin_index * w END AS bin_upper,
       coalesce(c.row_count, 0)::BIGINT AS row_count
FROM BINS b CROSS JOIN MM LEFT JOIN C c ON c.bin_index = b.bin_index ORDER BY b.bin_index
