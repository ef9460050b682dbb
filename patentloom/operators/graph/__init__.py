"""Co-inventor graph analytics."""
