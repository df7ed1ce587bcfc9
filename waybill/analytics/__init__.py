"""Reports on the star schema: service metrics, shared measures, network operations and estimates."""
