"""Meter API calls and check them against API keys, quotas, rate limits and latency targets."""
