SELECT 100.0::DOUBLE * count_if(units_requested = 0) / count(*) AS zero_pct,
       100.0::DOUBLE * count_if(units_requested > 20) / count(*) AS over_20_pct FROM K
