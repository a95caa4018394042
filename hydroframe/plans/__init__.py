"""End-to-end jobs.  Each takes ``(spark, root)``, reads the tables under ``root``
and returns a DataFrame; nothing is collected to the driver."""
