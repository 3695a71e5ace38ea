"""Utilities for load balancing and fault tolerance on a cluster: scratch storage, size checks, salting and slicing."""
