"""General DataFrame operators; none of them knows about deliveries."""
