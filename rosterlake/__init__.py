"""rosterlake: roster ETL and cohort analytics as Spark DataFrame jobs.

The package turns stored web pages of a college-football statistics site into
typed roster and statistics tables, cleans them, resolves duplicate people,
maintains a keyed seven-table warehouse (insert, update, cascading delete,
constraint checks) and reports how often a hand-assigned label occurs in a
position cohort by team, state, conference and season.

Layout:

* ``functions``  column expressions (text normalisation, numeric parsing,
  hometown similarity) and the small HTML helper used inside extraction tasks;
* ``sources``    table readers and writers (Parquet tables, TSV, JSON,
  snapshots, warehouse folders);
* ``operators``  DataFrame -> DataFrame building blocks;
* ``plans``      end-to-end jobs over a folder of tables;
* ``streaming``  Structured Streaming jobs over page and statistic feeds.
"""

__version__ = "0.1.0"
