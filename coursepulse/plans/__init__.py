"""The reports and jobs, one function per report, each taking (spark, folder of tables)."""
