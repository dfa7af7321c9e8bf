"""quotelake: a Spark-native warehouse and analytics library for daily market quotes.

Landed price lines, company profile snapshots and index-membership listings are
turned into staging tables, a star schema (calendar, versioned company
dimension, daily quote fact with indicators) and a catalogue of analytical,
pattern and data-quality queries.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
