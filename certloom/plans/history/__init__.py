"""Track item history across snapshots and sheet versions."""
