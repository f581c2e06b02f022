"""Spark jobs for a video-game market lake.

Raw landed tables (store details, usage statistics, owner lists, scraped store
tables, studio lists, film and series pages, live-stream polls, saved HTML and
raw API bodies) become a cleaned zone, an integrated model with revenue
estimates, a warehouse fact table with reporting views, and statistical
studies.  Everything is expressed with the DataFrame API so Catalyst plans the
work and it scales with the cluster.
"""

__version__ = "0.1.0"
