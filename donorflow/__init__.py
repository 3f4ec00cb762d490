"""donorflow: cleaning and consolidating donor records with Spark.

From constituent, email and donation exports plus two lookups (tag mapping and
mail-domain verdicts) it builds one cleaned profile per constituent record,
tag counts, a table of data-quality findings, giving reports and streaming
ingestion of gift lines. Every step is a DataFrame function made of Spark's
built-in expressions.
"""

__version__ = "0.1.0"
