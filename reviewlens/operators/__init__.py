"""DataFrame-to-DataFrame operators on review tables; they chain with
``DataFrame.transform``."""
