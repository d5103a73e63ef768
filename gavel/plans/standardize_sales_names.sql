-- Each name in its most frequent spelling; case and outer spaces don't make another name.
WITH make_s AS (SELECT "make" AS v, first_value("make") OVER (PARTITION BY lower(trim("make", ' ')) ORDER BY count(*) DESC, "make") AS s FROM auction_sales WHERE "make" IS NOT NULL GROUP BY "make"),
model_s AS (SELECT "model" AS v, first_value("model") OVER (PARTITION BY lower(trim("model", ' ')) ORDER BY count(*) DESC, "model") AS s FROM auction_sales WHERE "model" IS NOT NULL GROUP BY "model"),
trim_s AS (SELECT "trim" AS v, first_value("trim") OVER (PARTITION BY lower(trim("trim", ' ')) ORDER BY count(*) DESC, "trim") AS s FROM auction_sales WHERE "trim" IS NOT NULL GROUP BY "trim"),
body_s AS (SELECT "body" AS v, first_value("body") OVER (PARTITION BY lower(trim("body", ' ')) ORDER BY count(*) DESC, "body") AS s FROM auction_sales WHERE "body" IS NOT NULL GROUP BY "body"),
transmission_s AS (SELECT "transmission" AS v, first_value("transmission") OVER (PARTITION BY lower(trim("transmission", ' ')) ORDER BY count(*) DESC, "transmission") AS s FROM auction_sales WHERE "transmission" IS NOT NULL GROUP BY "transmission"),
state_s AS (SELECT "state" AS v, first_value("state") OVER (PARTITION BY lower(trim("state", ' ')) ORDER BY count(*) DESC, "state") AS s FROM auction_sales WHERE "state" IS NOT NULL GROUP BY "state"),
color_s AS (SELECT "color" AS v, first_value("color") OVER (PARTITION BY lower(trim("color", ' ')) ORDER BY count(*) DESC, "color") AS s FROM auction_sales WHERE "color" IS NOT NULL GROUP BY "color"),
interior_s AS (SELECT "interior" AS v, first_value("interior") OVER (PARTITION BY lower(trim("interior", ' ')) ORDER BY count(*) DESC, "interior") AS s FROM auction_sales WHERE "interior" IS NOT NULL GROUP BY "interior"),
seller_s AS (SELECT "seller" AS v, first_value("seller") OVER (PARTITION BY lower(trim("seller", ' ')) ORDER BY count(*) DESC, "seller") AS s FROM auction_sales WHERE "seller" IS NOT NULL GROUP BY "seller")
SELECT a."year", make_s.s AS "make", model_s.s AS "model", trim_s.s AS "trim", body_s.s AS "body", transmission_s.s AS "transmission", a."vin", state_s.s AS "state", a."condition", a."odometer", color_s.s AS "color", interior_s.s AS "interior", seller_s.s AS "seller", a."mmr", a."sellingprice", a."saledate"
FROM auction_sales a
LEFT JOIN make_s ON a."make" = make_s.v
LEFT JOIN model_s ON a."model" = model_s.v
LEFT JOIN trim_s ON a."trim" = trim_s.v
LEFT JOIN body_s ON a."body" = body_s.v
LEFT JOIN transmission_s ON a."transmission" = transmission_s.v
LEFT JOIN state_s ON a."state" = state_s.v
LEFT JOIN color_s ON a."color" = color_s.v
LEFT JOIN interior_s ON a."interior" = interior_s.v
LEFT JOIN seller_s ON a."seller" = seller_s.v
