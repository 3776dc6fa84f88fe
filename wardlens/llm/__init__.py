"""Text preprocessing operators for language model training.

Nothing else in the library imports this package. All of its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- An output column overwrites any input column of the same name. Other input columns never collide
  with an operator's internal columns, regardless of their names.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning its in-flight tasks.
"""
