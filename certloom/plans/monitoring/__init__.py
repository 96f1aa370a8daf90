"""Job monitoring: dashboards, alerts and diagnostics built from executions and logs."""
