"""maltlake: layered (bronze, silver, gold) batch and streaming analytics on Spark.

A brewery directory is fetched daily from a paged JSON API, landed raw by day
(bronze), cleaned into a typed table partitioned by location (silver) and
counted by type and location (gold).  Every step is a DataFrame function, so
Catalyst plans, prunes and pushes down across the whole job.
"""

__version__ = "0.1.0"
