"""Native Spark column expressions. None of them require Python workers."""
