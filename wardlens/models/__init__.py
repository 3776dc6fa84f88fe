"""Model training, persistence, inference and explanation.

Data stays distributed across Spark partitions. Only model parameters, whose size is fixed by the
model's shape, are sent to tasks or collected from them.
"""
