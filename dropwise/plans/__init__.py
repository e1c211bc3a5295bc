"""Jobs: compositions of sources and operators that produce the stored tables, reports
and dashboard results. Functions named after a job take ``(spark, folder)`` where
``folder`` holds the input tables."""
