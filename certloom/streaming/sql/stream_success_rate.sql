SELECT function_name, window_end, executions, successes, success_pct, band, errors_per_second FROM ${trailing_rates}
