"""Statistical baseline models for recharge traffic."""
