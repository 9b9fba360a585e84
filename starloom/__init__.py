"""starloom: a Spark-native dimensional warehouse toolkit.

It stages daily weather observations from API replies, derives calendar,
country, city and condition dimensions with stable surrogate keys, upserts a
temperature fact at the (date, city) grain, checks key and reference
integrity, and answers the reporting queries of a weather dashboard.  Every
operator is a DataFrame-to-DataFrame function; only the modules in
``starloom.sources`` and the warehouse plans perform I/O.
"""

__version__ = "0.1.0"
