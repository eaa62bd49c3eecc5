SELECT count(*)::BIGINT AS n_observations, avg(e) AS mean_residual, stddev_samp(e) AS std_residual FROM HE
