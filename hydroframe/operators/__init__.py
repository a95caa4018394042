"""DataFrame -> DataFrame operators.  Station, fold, lead and scenario are key columns."""
