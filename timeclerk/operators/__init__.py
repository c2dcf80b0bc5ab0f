"""Pure DataFrame operators: rules, calendars, metrics, reports, integrity checks."""
