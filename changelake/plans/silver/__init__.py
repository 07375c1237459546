"""Build, merge, replay and reconcile the silver tables."""
