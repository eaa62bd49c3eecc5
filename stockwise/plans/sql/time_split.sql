SELECT (SELECT cutoff FROM CUT) AS cutoff_date,
       count_if(week_start_date < (SELECT cutoff FROM CUT))::BIGINT AS train_rows,
       count_if(week_start_date >= (SELECT cutoff FROM CUT))::BIGINT AS test_rows FROM P
