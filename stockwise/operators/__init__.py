"""DataFrame-to-DataFrame operators: cleaning, checks, panel, analytics,
forecasting, evaluation, inventory policy and dashboards."""
