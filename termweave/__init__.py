"""termweave: term weighting, text scoring and table cleaning on Spark.

The package is organised by the kind of work each module does:

* ``functions``  - ``Column -> Column`` expressions (cleaning, text normalisation, tokens).
* ``sources``    - readers and writers for tables and landed files.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (counting, weighting,
  scoring, sections, ranking, profiling, versions, machine learning).
* ``plans``      - end-to-end jobs over the procurement and book tables.
* ``streaming``  - Structured Streaming versions of the landing-file jobs.
"""

__version__ = "0.1.0"
