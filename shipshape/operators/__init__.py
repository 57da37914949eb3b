"""DataFrame operators: conform, load, reconcile, profile, assess, report."""
