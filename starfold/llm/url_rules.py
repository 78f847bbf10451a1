"""URL filters: pattern rules found through their rarest literal word.

A rule is a regular expression over ``host + path``, together with words that every URL it
matches must contain. Rules are indexed by the one of these words that is rarest among the
URLs at hand. A URL is cut into words, these fetch the few rules filed under them, and only
those run their expressions; the number of rules hardly affects the time per URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a word in URLs and rules; words are compared in lower case.
WORD = re.compile(r"[^\W_]+")
#: The letters of a word with digits in it, such as ``casino777``.
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Rule:
    """``name`` is reported; of matching rules the one with the highest ``rank`` decides."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: tuple[int, int] = (0, 0)


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Fits ``host`` and all its subdomains where the URL's path starts with ``path``; longer rules win.

    The last word of ``path`` may go on in the URL, so only words followed by another
    character of the rule are certain to appear whole.
    """
    name = host.lower() + path
    whole = tuple(m.group().lower() for m in WORD.finditer(name) if m.end() < len(name))
    return Rule(name, verdict, rf"(?s)\A(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(path)}", whole, (1, len(name)))


def word_rule(verdict: str, *words: str, host_only: bool = False) -> Rule:
    """Fits hosts and paths holding these words one after another, with any one separator between them.

    Digits may adjoin words of letters alone. ``host_only`` leaves paths out.
    """
    body = r"[\W_]".join(map(re.escape, words))
    part = r"[^\W\d_]" if all(map(LETTERS.fullmatch, words)) else r"[^\W_]"
    start = r"\A[^/]*" if host_only else ""
    return Rule("-".join(words), verdict, rf"(?i){start}(?<!{part}){body}(?!{part})", tuple(w.lower() for w in words))


#: Phrases of hosts and paths whose pages are not wanted, by kind. Plurals and joined spellings are added.
PHRASES = {
    "gambling": """casino, casino online, kasino, poker, slots, slot machine, slot online, jackpot, roulette, blackjack, baccarat, betting,
        sportsbook, sports bet, free bet, free spin, best odds, betting odds, bookmaker, bookie, gambling, gambler, igaming, lotto,
        online lottery, online bingo, bingo bonus, no deposit bonus, deposit bonus, video poker, live dealer, togel, judi, sbobet, betway,
        betfair, bwin, unibet, ladbrokes, xbet, apuestas, apuestas deportivas, tragaperras, casa de apuestas, paris sportifs, pari sportif,
        machine a sous, jeux de casino, sportwetten, glücksspiel, gluecksspiel, spielautomat, spielautomaten, spielbank, казино, ставки""",
    "adult": """porn, porno, pornstar, pornography, pornographic, pornografia, pornhub, xvideos, xnxx, xhamster, youporn, redtube, xxx, nsfw,
        escorts, escort girl, escort service, hentai, milf, camgirl, cam girl, live cam girl, sex cam, sexcam, webcam sex, sex chat, sex video, sex tape,
        sex shop, sex toy, free sex, live sex, hot sex, sex dating, adult video, adult movie, adult film, adult dating, adult chat, adult content,
        adult toy, adult webcam, adult site, adult entertainment, nude girl, nude pic, naked girl, hot girl, erotica, erotic, erotik, erotico, blowjob,
        bdsm, fetish, onlyfans, stripper, strip club, striptease, playboy, putas, chicas desnudas, femme nue, sexe gratuit, порно, секс""",
    "advertising": """adserver, ad server, ad serving, adservice, ad service, adsystem, ad system, ad network, ad exchange, ad tracker, ad tracking,
        ad click, adclick, ads track, ad track, banner ad, popup ad, pop under, popunder, popads, click tracker, click tracking, clicktrack, clicktracker,
        conversion tracking, tracking pixel, pixel tracking, web beacon, web bug, affiliate link, affiliate tracking, doubleclick, googlesyndication,
        googleadservices, googletagmanager, googletagservices, adsense, adnxs, adroll, adform, admob, adcolony, taboola, outbrain, criteo, pubmatic,
        rubiconproject, openx, moatads, scorecardresearch, quantserve, bluekai, demdex, propellerads, exoclick, trafficjunky, zedo, werbebanner""",
    "pharmacy": """cheap pill, diet pill, weight loss pill, sex pill, buy pill, pills online, online pharmacy, pharmacy online, cheap pharmacy, canadian pharmacy,
        canada pharmacy, discount pharmacy, internet pharmacy, no prescription, without prescription, cheap med, cheap drug, buy drugs online,
        viagra, cialis, levitra, sildenafil kaufen, generic viagra, kamagra, tadalafil, vardenafil, buy sildenafil, buy xanax, buy valium, buy tramadol,
        buy ambien, buy adderall, buy oxycontin, buy oxycodone, buy steroids, cheap xanax, phentermine, male enhancement, penis enlargement,
        potenzmittel, farmacia barata, pharmacie sans ordonnance, ohne rezept, sin receta""",
    "spam": """spam farm, link farm, link exchange, link building service, buy backlinks, cheap backlinks, buy followers, buy likes, buy traffic,
        free traffic, free money, easy money, fast cash, quick cash, easy cash, earn money fast, make money fast, make money online, get rich, get rich quick,
        work from home job, payday loan, payday advance, cash advance, bad credit loan, instant loan, no credit check, free gift card, free iphone,
        free prize, claim prize, claim your prize, you won, congratulations winner, miracle cure, lose weight fast, replica watch, replica watches,
        replica bag, replica handbag, replica rolex, fake rolex, fake id, fake diploma, fake passport, buy diploma, essay writing service, buy essay,
        doorway page, crypto giveaway, bitcoin giveaway, double your bitcoin, binary options, dinero facil, argent facile, schnelles geld""",
    "malware": """malware download, spyware download, trojan download, keylogger download, exploit kit, drive by download,
        warez, torrents, torrent download, crackz, serialz, keygen, key generator, serial key, license crack, crack download, cracked software, cracked game,
        full crack, nulled, nulled script, free full version, hack tool, cheat engine download, account hack, password stealer, fake antivirus,
        virus alert, your computer is infected, flash player update, update flash player, codec download, verify your account, account suspended""",
}
#: Phrases that are harmless in paths (adult education, news about malware) but tell what a host is for.
HOST_PHRASES = {
    "gambling": "bet, better bets, wager, lottery, bingo, wetten",
    "adult": "adult, sex, sexy, sexe, sexo, nude, naked, sexcams, swinger",
    "advertising": "ads, adv, advert, advertising, advertisement, adtech, adclicks, tracker, banners",
    "pharmacy": "pill, meds, steroid",
    "spam": "spam, spammer, payday, replica, backlink, giveaway, clickbait, freebie",
    "malware": "malware, spyware, adware, ransomware, botnet, phishing, torrent, cracks",
}


def phrase_rules(verdict: str, phrases: str, host_only: bool = False) -> list[Rule]:
    """Word rules for comma-separated phrases, each also in the plural and with its words joined."""
    spellings: dict[tuple[str, ...], None] = {}
    for phrase in phrases.split(","):
        *first, last = phrase.split()
        for end in (last,) if last.endswith("s") else (last, f"{last}s"):
            spellings |= {(*first, end): None, ("".join((*first, end)),): None}
    return [word_rule(verdict, *words, host_only=host_only) for words in spellings]


#: Rules against gambling, adult pages, advertising and tracking, pharmacy offers, spam and malware.
UNWANTED = [
    *(rule for phrases in PHRASES.values() for rule in phrase_rules("block", phrases)),
    *(rule for phrases in HOST_PHRASES.values() for rule in phrase_rules("block", phrases, host_only=True)),
]


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host after the first ``://`` with A to Z lower-cased; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = re.search(r"[/?#]", rest)
    host = rest[: end.start()] if end else rest
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    return host.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"), path


def url_words(host: str, path: str) -> set[str]:
    name = (host + path).lower()
    return {*WORD.findall(name), *LETTERS.findall(name)}


class RuleIndex:
    """Rules filed under their rarest word; those without a certain word are tried on every URL."""

    def __init__(self, rules: Sequence[Rule], frequency: dict[str, int]) -> None:
        self.always: list[tuple[Rule, re.Pattern]] = []
        self.filed: dict[str, list[tuple[Rule, re.Pattern]]] = {}
        for rule in rules:
            entry = (rule, re.compile(rule.pattern))
            if rule.words:
                self.filed.setdefault(min(rule.words, key=lambda w: (frequency.get(w, 0), w)), []).append(entry)
            else:
                self.always.append(entry)

    def match(self, host: str, path: str) -> Rule | None:
        """The highest-ranking rule that fits, or None."""
        if not host and not path:
            return None
        found = list(self.always)
        for word in url_words(host, path):
            found += self.filed.get(word, ())
        fits = [rule for rule, pattern in found if pattern.search(host + path)]
        return max(fits, key=lambda r: (r.rank, r.name), default=None)


def word_frequencies(urls: DataFrame, url_col: str, words: Sequence[str]) -> dict[str, int]:
    """How many URLs hold each of ``words``; the result has at most one entry per rule word."""
    wanted = frozenset(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            for url in batch.column(0).to_pylist():
                for word in url_words(*split_url(url)) & wanted:
                    counts[word] = counts.get(word, 0) + 1
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, pa.schema([("word", pa.string()), ("n", pa.int64())]))

    found = urls.select(F.col(url_col).cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"]: row["n"] for row in found.collect()}


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """(``id_col``, host, path, rule, verdict, pattern) of every row of ``pages``.

    ``rule`` names the site rule that decided, ``pattern`` the word rule; both are null when
    nothing fits and ``default`` holds. Site rules go before word rules. Null URLs and those
    without ``://`` have an empty host and path and get the default. Repeated rows are judged
    alike; further columns are not read.
    """
    index = RuleIndex(rules, word_frequencies(pages, url_col, [w for r in rules for w in r.words]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            fits = [index.match(*part) for part in parts]
            site = [r.name if r and r.rank[0] else None for r in fits]
            word = [r.name if r and not r.rank[0] else None for r in fits]
            columns = [[p[0] for p in parts], [p[1] for p in parts], site, [r.verdict if r else default for r in fits], word]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.string()) for c in columns)], ["id", "host", "path", "rule", "verdict", "pattern"]
            )

    kind = pages.schema[id_col].dataType.simpleString()
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    return read.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string, pattern string").withColumnRenamed("id", id_col)
