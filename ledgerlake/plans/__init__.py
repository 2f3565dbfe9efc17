"""Business queries over the curated tables and the range jobs that maintain them."""
