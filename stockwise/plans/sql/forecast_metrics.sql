SELECT count(*)::BIGINT AS n_observations, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       sum(abs(e)) / nullif(sum(abs(units_requested)), 0) AS wape FROM HE
