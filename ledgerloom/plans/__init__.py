"""The bronze, silver and gold layers, and the pipelines that orchestrate them."""
