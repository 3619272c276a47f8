"""Text corpus preparation for language-model training: filtering, deduplication, packing, sharding and search.

Each operator has its own module and works on DataFrames. ``queries`` applies them to a directory of tables
with the default settings. Nothing else in the library depends on this package.

Conventions shared by all operators:

- A document is identified by its id and text. Rows that match on both are duplicates and get the same result.
  Rows that share only the id are different documents. Null ids are allowed and sort last.
- Columns that an operator does not read never affect it, whatever their names. Columns that it adds
  overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
- Sampling and salting are hash-based, and intermediate tables are written under ``spark.checkpoint.dir``, so a
  task that is retried after executor loss produces the same rows.
"""
