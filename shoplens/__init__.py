"""Online-shop analytics on Spark: cleaning, sales, customer, visit and click-feed reports, batch jobs and streams."""
