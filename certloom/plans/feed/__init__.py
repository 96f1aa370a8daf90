"""Event feed jobs: build envelopes, send them, and reconcile deliveries."""
