"""Table builders and jobs. Builders are pure DataFrame -> DataFrame; jobs take
``(spark, source_dir)``, read the raw tables landed there and return a result."""
