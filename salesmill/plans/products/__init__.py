"""Product analytics: assortment, channel comparison, market baskets and purchase sequences."""
