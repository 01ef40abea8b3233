"""Link graph construction and analysis."""
