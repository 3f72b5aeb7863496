"""strata: county health-equity tables and a searchable document corpus, built as Spark jobs.

Two lanes share one package:

* the structured lane lands county outcome extracts and survey payloads (Bronze),
  conforms them and quarantines rows that break quality rules (Silver), and joins
  outcomes to socioeconomic indicators with burden and poverty bands (Gold), with
  gates and audit logs along the way; dashboard queries read Gold;
* the document lane turns landed HTML and PDF files into text, overlapping chunks
  and a vector table that answers nearest-chunk questions.

Everything is a function from DataFrames to DataFrames (``strata.operators``),
composed into runnable jobs (``strata.plans``) that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
