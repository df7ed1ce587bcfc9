"""The ``waybill`` CLI: ``jobs`` writes to a data lake, ``reading`` queries it, and ``main`` is the entry point."""
