"""Shop clickstream analytics: views, cart additions and purchases."""
