"""fieldweave: build a field catalog (data dictionary) from API documentation at scale.

The library turns tables of rendered documentation pages, already-split schema rows,
JSON catalog export files and generated descriptions into a clean field catalog:

* ``sources``    read the input tables, parse HTML pages, classify catalog files;
* ``functions``  column expressions (snake_case names, Unicode strip, description templates);
* ``operators``  DataFrame -> DataFrame steps (capture cleaning, the hierarchical fold,
                 audits, name normalisation, description enhancement);
* ``plans``      end-to-end jobs (extraction, refinement with resumable stages, upserts);
* ``streaming``  Structured Streaming versions of the extraction and enhancement jobs.

Every operator is lazy: it returns a DataFrame and never collects data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
