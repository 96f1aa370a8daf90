SELECT function_name, window_end, errors, errors_per_second FROM ${trailing_rates}
