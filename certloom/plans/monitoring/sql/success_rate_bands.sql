SELECT function_name, window_end, executions, successes, success_pct, band FROM ${trailing_rates}
