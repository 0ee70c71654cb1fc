"""The weekly change report: new and expired bonds, coupon resets and large price moves."""
