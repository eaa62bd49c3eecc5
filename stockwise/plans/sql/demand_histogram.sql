WITH BINS AS (SELECT range::INT AS bin_index FROM range(29)),
C AS (SELECT least(floor(units_requested / 2), 28)::INT AS bin_index, count(*) AS row_count FROM K
      WHERE units_requested BETWEEN 0 AND 58 GROUP BY 1)
SELECT b.bin_index, (b.bin_index * 2)::DOUBLE AS bin_lower, (b.bin_index * 2 + 2)::DOUBLE AS bin_upper,
       coalesce(c.row_count, 0)::BIGINT AS row_count
FROM BINS b LEFT JOIN C c USING (bin_index) ORDER BY bin_index
