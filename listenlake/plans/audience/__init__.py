"""Reports on users: their subscription plans, listening activity, likes, comments and follows."""
