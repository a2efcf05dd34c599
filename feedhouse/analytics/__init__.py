"""Analytics and lightweight statistical models built on the staging tables and marts."""
