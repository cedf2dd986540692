"""DataFrame -> DataFrame operators: refinement, joins, profiles, KPIs, quality,
corrections and file layout.  They work the same on batch and streaming frames
wherever the operation is row-wise."""
