"""DataFrame transformations, independent of input paths, outputs and batching.

Multi-pass operators run some passes eagerly and materialise reused intermediate results in the
cluster's shared directory.

``joins``, ``groups``, ``ordering``, ``quantiles`` and ``graph`` are skew-resistant building blocks
that keep a hot device, partition or location from being processed by a single task. The other
modules contain the telemetry logic.
"""
