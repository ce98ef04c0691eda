"""Customer product analytics: holdings, hierarchy, adoption and cross-selling."""
