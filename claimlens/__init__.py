"""claimlens: health-insurance claim payment analytics on Spark.

The package turns a raw, text-typed claim payment feed into clean claims and a
family of reports: data quality, monthly trends, payer and specialty mix, two
month root-cause comparisons and a per-payer drop-risk model. Every operator is
a lazy ``DataFrame -> DataFrame`` function; the ``plans`` package wires them
into named jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
