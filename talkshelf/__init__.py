"""talkshelf: Spark jobs for a talk catalog.

The package turns flat extracts of talks, details, tags and "watch next" links
into nested catalog documents, answers whole tables of paged lookup requests,
derives like state from a toggle log in batch or as a stream, and reports on the
quality of the raw inputs. Every job is a lazy DataFrame plan built from
built-in Spark SQL operators, so Catalyst prunes columns, pushes filters into
the Parquet scans and picks join strategies at run time.

Layout:

* ``sources``   -- readers and writers: Parquet tables, the two CSV dialects of
  the extracts, JSON Lines / Parquet documents.
* ``functions`` -- Column expressions: duration parsing and formatting, date and
  tag normalisation, decoding of service response bodies.
* ``operators`` -- DataFrame-to-DataFrame building blocks: shaping the catalog,
  link validation and pruning, paging, like state, graph and similarity work.
* ``plans``     -- end-to-end jobs that read the source tables and return the
  result DataFrame of one query.
* ``streaming`` -- Structured Streaming versions of the like-state jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
