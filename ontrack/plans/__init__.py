"""Delivery-domain plans: staging, warehouse, KPIs, reports, features, models."""
