WITH parsed AS (
    SELECT page_id, string_split_regex(lower(url_decode(coalesce(url, ''))), '\PL+') AS terms,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
),
hits AS (
    SELECT *,
           list_intersect(terms, ['camgirl', 'camgirls', 'hentai', 'livesex', 'porn', 'porno', 'pornos', 'sexcam',
                                  'sexcams', 'freebets', 'freespins', 'onlinecasino', 'onlinecasinos', 'onlinepoker',
                                  'sportsbook', 'sportsbooks', 'keygen', 'keygens', 'warez', 'cialis', 'kamagra',
                                  'levitra', 'viagra']) AS strict,
           list_intersect(terms, ['escort', 'escorts', 'nsfw', 'nude', 'nudes', 'xxx', 'bets', 'betting', 'blackjack',
                                  'casino', 'casinos', 'gambling', 'pills', 'roulette']) AS heavy,
           list_intersect(terms, ['adult', 'cams', 'dating', 'erotic', 'sex', 'webcam', 'webcams', 'bet', 'jackpot',
                                  'jackpots', 'lottery', 'poker', 'slots', 'spins', 'wager', 'crack', 'cracked',
                                  'meds', 'pill', 'torrent', 'torrents']) AS medium,
           list_intersect(terms, ['bonus', 'bonuses', 'buy', 'cheap', 'free', 'hot', 'win']) AS light,
           list_sort(heavy || medium || light) AS soft,
           3 * len(heavy) + 2 * len(medium) + len(light) AS soft_weight
    FROM parsed
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, CASE WHEN len(strict) > 0 OR soft_weight >= 4 THEN 'block' ELSE 'allow' END) AS verdict,
       array_to_string(list_sort(strict), ' ') AS strict_terms, array_to_string(soft, ' ') AS soft_terms, soft_weight
FROM hits LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
