SELECT * FROM daily_rates
