"""Named jobs.  Each ``job(spark, base_dir, **params)`` reads the raw tables
in ``base_dir`` and returns a lazy DataFrame; ``*_SQL`` constants beside a job
state the same result in plain SQL over the raw tables, for testing."""
